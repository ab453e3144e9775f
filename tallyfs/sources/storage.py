"""Storage access used inside tasks (and on the driver for housekeeping).

Local paths and ``file:`` URIs go through the operating system, which is the
only way to see symlinks, owners and permission bits. Other schemes go
through ``pyarrow.fs`` when its client for that scheme is available.
"""

from __future__ import annotations

import os
import posixpath

CHUNK = 8 << 20


def is_local_uri(uri: str) -> bool:
    return uri.startswith("file:") or uri.startswith("/")


def to_local(uri: str) -> str:
    if uri.startswith("file://"):
        return uri[len("file://"):] or "/"
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def remote_fs(uri: str):
    """(file system, path) for a non-local URI through ``pyarrow.fs``
    (HDFS, S3, GCS, ...); Hadoop's ``s3a`` scheme is read as ``s3``."""
    import pyarrow.fs as pafs
    if uri.startswith("s3a://"):
        uri = "s3://" + uri[len("s3a://"):]
    return pafs.FileSystem.from_uri(uri)


def _child(parent: str, name: str) -> str:
    return parent + name if parent.endswith("/") else f"{parent}/{name}"


def list_dir(uri: str) -> list:
    """Entries of a folder as (path, name, is_dir, is_symlink, length);
    listing a file gives that file; a missing path raises FileNotFoundError."""
    return _list_local(uri) if is_local_uri(uri) else _list_arrow(uri)


def _list_local(uri: str) -> list:
    import stat as st_
    local = to_local(uri)
    st = os.lstat(local)
    if not st_.S_ISDIR(st.st_mode):
        return [(uri, posixpath.basename(uri.rstrip("/")), False, st_.S_ISLNK(st.st_mode),
                 st.st_size if st_.S_ISREG(st.st_mode) else 0)]
    out = []
    with os.scandir(local) as it:
        for e in it:
            est = e.stat(follow_symlinks=False)
            out.append((_child(uri, e.name), e.name, st_.S_ISDIR(est.st_mode), st_.S_ISLNK(est.st_mode),
                        est.st_size if st_.S_ISREG(est.st_mode) else 0))
    return out


def _list_arrow(uri: str) -> list:
    import pyarrow.fs as pafs
    fs, path = remote_fs(uri)
    info = fs.get_file_info(path)
    if info.type == pafs.FileType.NotFound:
        raise FileNotFoundError(uri)
    if info.type != pafs.FileType.Directory:
        return [(uri, info.base_name, False, False, info.size or 0)]
    out = []
    for fi in fs.get_file_info(pafs.FileSelector(path, recursive=False)):
        is_dir = fi.type == pafs.FileType.Directory
        out.append((_child(uri, fi.base_name), fi.base_name, is_dir, False,
                    0 if is_dir else (fi.size or 0)))
    return out


def status(uri: str) -> tuple:
    """(length, modification_ms, owner, group, permission, is_regular_file);
    attributes the store cannot supply are None. A missing path raises."""
    if is_local_uri(uri):
        import grp
        import pwd
        import stat as st_
        st = os.lstat(to_local(uri))
        try:
            owner = pwd.getpwuid(st.st_uid).pw_name
        except KeyError:
            owner = None
        try:
            group = grp.getgrgid(st.st_gid).gr_name
        except KeyError:
            group = None
        regular = st_.S_ISREG(st.st_mode)
        return (st.st_size if regular else 0, st.st_mtime_ns // 1_000_000, owner, group,
                st_.filemode(st.st_mode)[1:], regular)
    import pyarrow.fs as pafs
    fs, path = remote_fs(uri)
    info = fs.get_file_info(path)
    if info.type == pafs.FileType.NotFound:
        raise FileNotFoundError(uri)
    regular = info.type == pafs.FileType.File
    mtime = info.mtime_ns // 1_000_000 if info.mtime_ns is not None else None
    return (info.size if regular else 0, mtime, None, None, None, regular)


def read_all(uri: str) -> bytes:
    """Every byte of a file, unchanged (never decompressed)."""
    if is_local_uri(uri):
        with open(to_local(uri), "rb") as f:
            return f.read()
    fs, path = remote_fs(uri)
    with fs.open_input_stream(path, compression=None) as f:
        return f.read()


def read_range(uri: str, offset: int, length: int) -> bytes:
    """Read ``length`` bytes at ``offset``; a short read is an error."""
    if is_local_uri(uri):
        with open(to_local(uri), "rb") as f:
            f.seek(offset)
            data = f.read(length)
    else:
        fs, path = remote_fs(uri)
        with fs.open_input_file(path) as f:
            data = f.read_at(length, offset)
    if len(data) != length:
        raise IOError(f"short read of {uri} at {offset}: {len(data)} of {length} bytes")
    return data


def safe_relative(name: str) -> str | None:
    """Normalised relative path of ``name``, or None when it is absolute or
    would climb out of its folder."""
    if name is None or name.startswith("/") or name == "":
        return None
    norm = posixpath.normpath(name)
    if norm == ".." or norm.startswith("../") or norm.startswith("/") or norm == ".":
        return None
    return norm


class AtomicWriter:
    """Writes one file under a temporary name and moves it into place.

    Readers never see a torn file: the final name appears only when the
    content is complete. Local paths use a temporary file and a rename (with
    ``link`` when the target must not be replaced, so that check is atomic)
    and skip runs of zero bytes with a seek, so sparse files stay sparse.
    Other URIs write a ``pyarrow.fs`` output stream and move it into place.
    The temporary name lives in ``tmp_dir`` (default: the target's folder),
    which must be on the same storage.
    """

    def __init__(self, uri: str, tmp_dir: str | None = None):
        self.uri = uri
        self.local = is_local_uri(uri)
        name = f".{posixpath.basename(uri)}.{os.getpid()}.{os.urandom(6).hex()}.tmp"
        self.size = 0
        if self.local:
            path = to_local(uri)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            tmp_parent = to_local(tmp_dir) if tmp_dir else os.path.dirname(path)
            os.makedirs(tmp_parent, exist_ok=True)
            self.tmp = os.path.join(tmp_parent, name)
            self.f = open(self.tmp, "wb")
        else:
            self.fs, self.path = remote_fs(uri)
            tmp_parent = remote_fs(tmp_dir)[1] if tmp_dir else posixpath.dirname(self.path)
            self.fs.create_dir(posixpath.dirname(self.path), recursive=True)
            self.fs.create_dir(tmp_parent, recursive=True)
            self.tmp = posixpath.join(tmp_parent, name)
            self.f = self.fs.open_output_stream(self.tmp, compression=None)

    def write(self, chunk: bytes) -> None:
        if not chunk:
            return
        if self.local and chunk.count(0) == len(chunk):
            self.f.seek(len(chunk), os.SEEK_CUR)
        else:
            self.f.write(chunk)
        self.size += len(chunk)

    def commit(self, overwrite: bool = True) -> int:
        """Move the file into place; without ``overwrite`` an existing target
        is left alone and FileExistsError is raised."""
        try:
            if self.local:
                self.f.truncate(self.size)
                self.f.close()
                target = to_local(self.uri)
                if overwrite:
                    os.replace(self.tmp, target)
                else:
                    os.link(self.tmp, target)
                    os.unlink(self.tmp)
            else:
                import pyarrow.fs as pafs
                self.f.close()
                exists = self.fs.get_file_info(self.path).type != pafs.FileType.NotFound
                if exists and not overwrite:
                    raise FileExistsError(self.uri)
                if exists:
                    self.fs.delete_file(self.path)
                self.fs.move(self.tmp, self.path)
        except BaseException:
            self.abort()
            raise
        return self.size

    def abort(self) -> None:
        try:
            self.f.close()
        except Exception:
            pass
        if self.local:
            if os.path.lexists(self.tmp):
                os.unlink(self.tmp)
        else:
            import pyarrow.fs as pafs
            if self.fs.get_file_info(self.tmp).type != pafs.FileType.NotFound:
                self.fs.delete_file(self.tmp)


def write_atomic(uri: str, chunks, overwrite: bool = True, tmp_dir: str | None = None) -> int:
    """Write ``chunks`` to ``uri`` through an :class:`AtomicWriter`; returns
    the byte count. Without ``overwrite`` an existing target raises
    FileExistsError and is left alone."""
    w = AtomicWriter(uri, tmp_dir)
    try:
        for chunk in chunks:
            w.write(chunk)
    except BaseException:
        w.abort()
        raise
    return w.commit(overwrite)


def exists(uri: str) -> bool:
    if is_local_uri(uri):
        return os.path.lexists(to_local(uri))
    import pyarrow.fs as pafs
    fs, path = remote_fs(uri)
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def iter_chunks(uri: str, chunk: int = CHUNK):
    """The bytes of a file in chunks, from any storage."""
    if is_local_uri(uri):
        with open(to_local(uri), "rb") as f:
            while True:
                b = f.read(chunk)
                if not b:
                    return
                yield b
    fs, path = remote_fs(uri)
    with fs.open_input_stream(path, compression=None) as f:
        while True:
            b = f.read(chunk)
            if not b:
                return
            yield b


def sha256_of(uri: str) -> tuple[int, str]:
    """(length, SHA-256 hex digest) of a file, streamed."""
    import hashlib
    h = hashlib.sha256()
    n = 0
    for b in iter_chunks(uri):
        h.update(b)
        n += len(b)
    return n, h.hexdigest()


def readable_length(uri: str) -> int:
    """Length of a file that can be opened, through links."""
    if is_local_uri(uri):
        with open(to_local(uri), "rb") as f:
            return os.fstat(f.fileno()).st_size
    fs, path = remote_fs(uri)
    with fs.open_input_file(path) as f:
        return f.size()


def stored_blocks(uri: str, block: int) -> list[int]:
    """Where each ``block`` bytes of a file start that are at least partly stored.
    The other blocks are holes of a sparse local file, which read as zeros."""
    if not is_local_uri(uri):
        return list(range(0, readable_length(uri), block))
    import errno
    out, pos = [], 0
    with open(to_local(uri), "rb") as f:
        size = os.fstat(f.fileno()).st_size
        while pos < size:
            try:
                found = os.lseek(f.fileno(), pos, os.SEEK_DATA)
            except OSError as e:
                if e.errno == errno.ENXIO:
                    break
                raise
            out.append(found - found % block)
            pos = out[-1] + block
    return out


def join_uri(base: str, rel: str) -> str:
    return base.rstrip("/") + "/" + rel


def make_dirs(uri: str) -> None:
    """Create a folder and its parents; an existing file in the way is replaced."""
    if is_local_uri(uri):
        path = to_local(uri)
        if os.path.lexists(path) and not os.path.isdir(path):
            os.unlink(path)
        os.makedirs(path, exist_ok=True)
        return
    import pyarrow.fs as pafs
    fs, path = remote_fs(uri)
    if fs.get_file_info(path).type == pafs.FileType.File:
        fs.delete_file(path)
    fs.create_dir(path, recursive=True)


def is_dir(uri: str) -> bool:
    """True for a folder (a local link to a folder counts)."""
    if is_local_uri(uri):
        return os.path.isdir(to_local(uri))
    import pyarrow.fs as pafs
    fs, path = remote_fs(uri)
    return fs.get_file_info(path).type == pafs.FileType.Directory


def copy_link(src: str, dst: str, tmp_dir: str) -> None:
    """Recreate a local link at ``dst``, with the same target as written in ``src``."""
    if not (is_local_uri(src) and is_local_uri(dst)) or not os.path.islink(to_local(src)):
        raise OSError(f"{src} is a folder, not a link that can be copied")
    target, tmp = to_local(dst), os.path.join(to_local(tmp_dir), os.urandom(8).hex())
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.makedirs(to_local(tmp_dir), exist_ok=True)
    os.symlink(os.readlink(to_local(src)), tmp)
    try:
        os.replace(tmp, target)
    except OSError:
        os.unlink(tmp)
        raise


def is_dangling(uri: str) -> bool:
    """True for a local link whose target is missing."""
    return is_local_uri(uri) and os.path.islink(to_local(uri)) and not os.path.exists(to_local(uri))


def delete(uri: str) -> None:
    """Remove a file, link or folder tree; a missing path is not an error."""
    if is_local_uri(uri):
        import shutil
        path = to_local(uri)
        if os.path.isdir(path) and not os.path.islink(path):
            shutil.rmtree(path)
        elif os.path.lexists(path):
            os.unlink(path)
        return
    import pyarrow.fs as pafs
    fs, path = remote_fs(uri)
    kind = fs.get_file_info(path).type
    if kind == pafs.FileType.Directory:
        fs.delete_dir(path)
    elif kind != pafs.FileType.NotFound:
        fs.delete_file(path)


def copy_file(src: str, dst: str, tmp_dir: str) -> int:
    """Copy one file's bytes to ``dst`` (replacing it) via an atomic write.

    Between local paths only the data segments are copied (holes stay
    holes, ``copy_file_range`` keeps the bytes in the kernel); otherwise the
    bytes stream through in chunks.
    """
    if not (is_local_uri(src) and is_local_uri(dst)):
        return write_atomic(dst, iter_chunks(src), overwrite=True, tmp_dir=tmp_dir)
    import errno
    fi = os.open(to_local(src), os.O_RDONLY)
    try:
        size = os.fstat(fi).st_size
        w = AtomicWriter(dst, tmp_dir)
        try:
            w.f.flush()
            fo = w.f.fileno()
            pos = 0
            while pos < size:
                try:
                    start = os.lseek(fi, pos, os.SEEK_DATA)
                except OSError as e:
                    if e.errno == errno.ENXIO:
                        break
                    raise
                end = os.lseek(fi, start, os.SEEK_HOLE)
                off = start
                while off < end:
                    n = os.copy_file_range(fi, fo, end - off, off, off)
                    if n == 0:
                        break
                    off += n
                pos = end
            w.size = size
        except BaseException:
            w.abort()
            raise
        return w.commit(overwrite=True)
    finally:
        os.close(fi)


def resolve(uri: str) -> tuple | None:
    """What a path finally leads to, through any links: (path, is_dir, length).
    None if nothing is there or the links lead in a circle."""
    if is_local_uri(uri):
        try:
            path = os.path.realpath(to_local(uri), strict=True)
            size = os.stat(path).st_size
        except (OSError, ValueError):
            return None
        return path, os.path.isdir(path), 0 if os.path.isdir(path) else size
    import pyarrow.fs as pafs
    fs, path = remote_fs(uri)
    info = fs.get_file_info(path)
    if info.type == pafs.FileType.NotFound:
        return None
    is_folder = info.type == pafs.FileType.Directory
    return uri.rstrip("/"), is_folder, 0 if is_folder else info.size


def open_seekable(uri: str):
    """A file opened for reading at any position."""
    if is_local_uri(uri):
        return open(to_local(uri), "rb")
    fs, path = remote_fs(uri)
    return fs.open_input_file(path)


def write_file(uri: str, chunks) -> int:
    """Write ``chunks`` straight to ``uri``, for files of a folder that nobody reads yet."""
    size = 0
    if is_local_uri(uri):
        os.makedirs(os.path.dirname(to_local(uri)), exist_ok=True)
        out = open(to_local(uri), "wb")
    else:
        fs, path = remote_fs(uri)
        fs.create_dir(posixpath.dirname(path), recursive=True)
        out = fs.open_output_stream(path, compression=None)
    with out:
        for chunk in chunks:
            out.write(chunk)
            size += len(chunk)
    return size


def publish_folder(folder: str, target: str) -> bool:
    """Move a finished folder to ``target``; False if something is there already."""
    if exists(target):
        return False
    if is_local_uri(target):
        os.makedirs(os.path.dirname(to_local(target)), exist_ok=True)
        try:
            os.rename(to_local(folder), to_local(target))
        except (FileExistsError, NotADirectoryError):
            return False
        except OSError as e:
            import errno
            if e.errno != errno.ENOTEMPTY:
                raise
            return False
        return True
    fs, path = remote_fs(target)
    fs.create_dir(posixpath.dirname(path), recursive=True)
    fs.move(remote_fs(folder)[1], path)
    return True


def tree_sizes(uri: str) -> dict:
    """Length of every file below a folder, by relative path."""
    out, left = {}, [(uri, "")]
    while left:
        folder, at = left.pop()
        for path, name, is_folder, _, length in list_dir(folder):
            if is_folder:
                left.append((path, f"{at}{name}/"))
            else:
                out[at + name] = length
    return out
